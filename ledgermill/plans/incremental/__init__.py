"""Jobs that update stored tables incrementally. Each can be safely rerun on the same ``target_dir``."""
