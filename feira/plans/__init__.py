"""Batch jobs organized by layer, with their shared business rules and order-level facts."""
