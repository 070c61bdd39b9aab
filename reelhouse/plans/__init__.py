"""Jobs: whole units of work that read landed tables and return or publish results."""
