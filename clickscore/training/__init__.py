"""Product embeddings and the intent model, trained with MLlib."""

__all__ = []
