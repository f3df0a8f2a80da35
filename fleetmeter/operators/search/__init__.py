"""Vector similarity search and question answering over documents."""
