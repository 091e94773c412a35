"""Jobs that publish and fetch search documents."""
