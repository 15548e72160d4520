"""Revenue analytics: payers, spend and lifetime value."""
