"""Data governance and access control: groups, grants, policies, tags and lineage."""
