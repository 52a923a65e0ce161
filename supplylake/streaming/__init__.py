"""Structured Streaming jobs: shipment events and press-sensor alerts."""
