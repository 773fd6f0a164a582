"""plans of folderflow."""
