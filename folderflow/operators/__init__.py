"""operators of folderflow."""
