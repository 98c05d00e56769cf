"""Data marts and analytics for stations, routes, riders and bikes."""
