"""Business rules, metrics and checks implemented as DataFrame transformations."""
