"""Read-only analyses of the inputs, features, scores and published audiences."""
