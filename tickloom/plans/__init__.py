"""Strategies for distributing ordered, skewed and iterative workloads evenly across a cluster."""
