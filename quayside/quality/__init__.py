"""Data quality audits of the source records, covering both the rows that cleaning drops and those it retains."""
