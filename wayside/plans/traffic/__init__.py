"""Jobs that process roads, speeds, incidents, weather, trucks, deliveries and planned trips."""
