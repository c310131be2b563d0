"""Generate credit notes from marketplace refund feeds."""
