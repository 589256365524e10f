"""Per-pair price models: fitting, selection, storage and scoring."""
