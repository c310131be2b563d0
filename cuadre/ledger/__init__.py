"""ERP document processing: totals, IDs, numbering, attachments, messages and order links."""
