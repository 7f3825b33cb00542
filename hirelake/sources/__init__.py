"""Sources: landed API pages, message logs, older dump files, live API, catalog."""
