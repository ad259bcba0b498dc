"""Reading tables, raw lines and topics; writing results."""
