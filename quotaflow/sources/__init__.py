"""Readers of the landing tables: workbooks, HTML pages, responses, fetching."""
