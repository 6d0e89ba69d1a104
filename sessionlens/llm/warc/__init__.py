"""Web archives in the WARC format, with a two-level index for finding captures by URL."""
