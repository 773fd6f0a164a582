"""sources of folderflow."""
