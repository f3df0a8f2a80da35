"""Vector and document search jobs."""
