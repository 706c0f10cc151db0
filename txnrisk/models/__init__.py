"""Models trained on transaction history and review verdicts."""
