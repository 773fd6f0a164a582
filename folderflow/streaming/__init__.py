"""streaming of folderflow."""
