"""The jobs: bout, odds, page-extraction, refresh, analytics and model plans."""
