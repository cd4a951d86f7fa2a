"""DataFrame-to-DataFrame operators over records, corpus tables and links."""
