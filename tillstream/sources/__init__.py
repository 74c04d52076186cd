"""Data sources: topics, landing folders, stored feeds and feed replay."""
