"""Feature encoding, training, evaluation and scoring of the ticket classifiers."""
