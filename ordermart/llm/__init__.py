"""Preparing text, chats and embeddings for language-model training."""
