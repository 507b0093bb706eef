"""Learned estimates over the staged lines: lateness risk and reservation waits."""
