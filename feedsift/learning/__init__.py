"""Models trained on the corpus. All are built from exact integer counts, so training is deterministic."""
