"""End-to-end pipelines that publish output: pulls, cascades, corrections and exports."""
