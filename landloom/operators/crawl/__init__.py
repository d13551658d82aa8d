"""Operators that build listings and crawl reports from search templates and the fetch log."""
