"""The track warehouse: staging, intermediate models, marts, quality and reports."""
