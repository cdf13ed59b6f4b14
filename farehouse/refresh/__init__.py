"""Refresh pipeline that loads delivered files through the landing, raw and staging layers into a validated booking mart."""
