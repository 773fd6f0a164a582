"""functions of folderflow."""
