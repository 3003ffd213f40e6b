"""DataFrame transformations that turn raw logs into scores, ratings and routes."""
