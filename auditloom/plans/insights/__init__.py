"""LLM interpretation of error counts. Row-level data is never sent to the model."""
