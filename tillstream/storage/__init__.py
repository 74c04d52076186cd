"""Folders and tables on the cluster's shared file system."""
