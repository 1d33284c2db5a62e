"""DataFrame operators: core telemetry transformations and the skew-safe primitives they use."""
