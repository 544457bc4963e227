"""An exact self-join of documents by the Jaccard distance of their word shingles."""
