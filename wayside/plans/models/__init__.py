"""Batch jobs for 3-D design meshes, scans and point clouds."""
