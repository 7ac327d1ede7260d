"""Jobs that process logged API polls and scraped metric samples."""
