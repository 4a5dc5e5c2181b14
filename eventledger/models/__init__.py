"""Models trained on the protocol's history. Each forecast is evaluated on the last week, held out from training."""
