"""The staging, Silver and Gold warehouse models and their refresh pipeline."""
