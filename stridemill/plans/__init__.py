"""Jobs that chain operators and persist their outputs: the analysis pipeline, its stages, and serving."""
