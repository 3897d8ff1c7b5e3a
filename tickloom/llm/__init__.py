"""Text corpus preprocessing for LLM training. Not imported by the rest of the library."""
