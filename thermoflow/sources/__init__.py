"""Sources: tables, in-memory lists, text folders, message logs, custom ranges."""
