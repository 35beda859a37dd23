"""Models learned from the corpus and from relevance judgments."""
