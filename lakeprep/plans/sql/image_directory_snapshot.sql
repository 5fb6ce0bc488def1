SELECT relative_path, size, last_modified FROM image_files
