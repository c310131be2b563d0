"""Invoice creation from closed orders and their fiscal documents."""
