"""Row operators: binding layouts, classifying lines, upserting and merging families."""
