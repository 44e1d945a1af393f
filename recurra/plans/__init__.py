"""The reports: each module holds DataFrame-level functions and ``*_job`` wrappers."""
