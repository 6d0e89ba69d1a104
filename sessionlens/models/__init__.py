"""Models trained on the action log and the ledger."""
