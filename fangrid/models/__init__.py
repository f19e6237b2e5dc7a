"""Models trained on the catalog and the archive. Training and scoring run on the full data, without sampling."""
