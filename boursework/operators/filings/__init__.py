"""Parse report listings and zipped XBRL documents into financial records, and analyze them."""
