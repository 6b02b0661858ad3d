"""Composed jobs: the control suite, the nightly gated batch, replays and resets."""
