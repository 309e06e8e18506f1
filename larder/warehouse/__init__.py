"""The analytics warehouse: lakehouse exports, load jobs and the star schema."""
