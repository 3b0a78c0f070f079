"""Restartable streaming loads over landing folders of line-table files."""
