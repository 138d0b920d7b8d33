"""Reporting and analytics for a lab test booking and home sample collection service."""
