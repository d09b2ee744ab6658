"""Dataset discovery for stages that contain mixed file formats."""
