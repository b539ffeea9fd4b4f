"""Multi-step jobs that modify the store. Each can be safely interrupted and rerun."""
