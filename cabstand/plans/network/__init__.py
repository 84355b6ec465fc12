"""Graph analyses with locations as vertices and the trips between them as edges."""
