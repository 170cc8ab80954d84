"""Order risk: value tiers, per-address history, alerts and roll-ups."""
