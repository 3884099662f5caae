"""Tables and models that persist across runs and are updated incrementally."""
