"""sinks of folderflow."""
