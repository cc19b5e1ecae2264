"""Text-corpus operators: preparing documents for language-model training."""
